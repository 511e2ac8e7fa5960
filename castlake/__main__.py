from castlake.cli import main

main()
