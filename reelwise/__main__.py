from reelwise.cli import main

main()
